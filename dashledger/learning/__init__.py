"""Machine learning models for planning the review work that alerts generate."""
