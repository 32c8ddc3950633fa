"""DataFrame-to-DataFrame operators: cleaning, statistics, features, text, scoring, metrics, segments."""
