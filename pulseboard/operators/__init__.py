"""DataFrame -> DataFrame enrichment and checks: gender, sentiment, brand rules and
topic-feed quality."""
