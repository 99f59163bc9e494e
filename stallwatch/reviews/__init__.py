"""Extract places, reviewers and reviews from crawled documents, and derive review topics and keywords."""
