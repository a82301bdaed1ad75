"""Graph analysis of the flight network. Flights are reduced to distinct edges before any iteration."""
