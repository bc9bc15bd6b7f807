"""Stops, routes and timetables, and how they relate to bike stations and trips."""
