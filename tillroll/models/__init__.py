"""Statistical models of clean orders: affinities, outliers, forecasts and customer behaviour."""
