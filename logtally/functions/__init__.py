"""Grammar constants and Column expressions shared by every report."""
