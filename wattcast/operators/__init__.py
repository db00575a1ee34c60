"""Feature, model, report and scenario operators (DataFrame in, DataFrame out)."""
