"""Schema-validated table reads and versioned table publishing."""
