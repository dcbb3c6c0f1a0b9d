"""DataFrame-to-DataFrame operators: cleaning, profiles, metrics, alerts, insights and categories."""
