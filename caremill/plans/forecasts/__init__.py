"""Two small predictive models on the same tables: hospital risk for outreach, and visit demand for staffing."""
