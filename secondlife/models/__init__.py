"""MLlib models: price quantiles, time to sell, demand forecasts, and their explanations."""
