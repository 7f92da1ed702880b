"""DataFrame operators over observation records and their aggregates."""
