"""Models trained on vacancy data: salaries, roles, professions, salary effects and forecasts."""
