"""Price indices, hedonic regressions and machine learning models."""
