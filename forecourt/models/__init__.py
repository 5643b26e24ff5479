"""Price models: training on Spark, car valuation and prediction explanations."""
