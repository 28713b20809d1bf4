"""Column builders: business rules, aggregate metrics, normal distribution, ranking."""
