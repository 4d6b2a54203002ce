"""Reports on data quality, card behaviour, merchants and card-merchant networks."""
