"""Column expressions: text, status, device, time, zone and money rules."""
