"""Listed symbols and their daily prices: loading, exporting, reporting and modelling."""
