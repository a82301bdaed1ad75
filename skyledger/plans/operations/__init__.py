"""Analyses of the stored flights by aircraft, airline, airport and route."""
