"""Price, review and assortment time series derived from the history table."""
