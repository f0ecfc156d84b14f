"""User dashboard metrics and detailed reports on salaries, cities and signups."""
