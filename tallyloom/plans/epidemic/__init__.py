"""Epidemic reporting over two daily feeds: one for cases and deaths, and one for vaccinations."""
