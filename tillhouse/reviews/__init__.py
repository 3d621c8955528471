"""Reviews: the review fact table, rating reports, and lists for the product and customer support teams."""
