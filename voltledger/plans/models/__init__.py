"""Models of registration data: imputation, forecasting, anomaly detection and entity resolution."""
