"""Reading inputs, writing outputs and persisting tables between runs."""
