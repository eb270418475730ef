"""Models trained on trace data: trends, forecasts, overload risk, usage clusters and anomalies."""
