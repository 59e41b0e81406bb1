"""Client alert preferences and their change history."""
