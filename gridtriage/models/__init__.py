"""Models for imputing missing inputs, forecasting one month ahead and clustering by risk."""
