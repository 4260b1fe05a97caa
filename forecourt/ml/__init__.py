"""Price models using Spark ML or custom boosting. All fit the log price, so predicted prices are always positive."""
