"""Monthly summaries, their incremental refresh, and the trend reports served from them."""
