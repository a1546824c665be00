"""Analytics on feeds, meters and settled months. Nothing in this package affects billing."""
