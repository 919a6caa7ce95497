"""Reports on data quality, the market, the model and the quote service."""
