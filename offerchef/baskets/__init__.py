"""Market basket analysis. A basket is the set of food articles offered to a customer on one day."""
