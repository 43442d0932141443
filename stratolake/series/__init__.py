"""Analysis of each place's readings as an irregular time series."""
