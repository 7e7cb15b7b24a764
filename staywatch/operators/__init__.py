"""DataFrame transformations for cleaning, feature engineering, encoding and reporting."""
