"""Volume and speed analytics for traffic planning."""
