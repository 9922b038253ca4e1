"""Models trained on the ledger: credit risk, card uptake, payment purposes, forecasting and anomaly detection."""
