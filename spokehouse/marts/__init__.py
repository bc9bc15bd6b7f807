"""Data marts derived from the trip history: cleaned trips, stations and ridership."""
