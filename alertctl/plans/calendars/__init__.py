"""Holiday and run calendars."""
