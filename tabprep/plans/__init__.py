"""Jobs composed from the operators: cleaning, feature engineering, reduction and the end-to-end pipeline."""
