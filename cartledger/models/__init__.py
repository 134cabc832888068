"""ML counterparts of the rule-based logic: segments, categories, refund risk and forecasts."""
