"""Models trained on the data lake: recommendations, renewals, viewer segments and traffic forecasts."""
