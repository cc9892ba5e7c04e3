"""Models trained on the fact table. Predictive models hold out the last week as the test set."""
