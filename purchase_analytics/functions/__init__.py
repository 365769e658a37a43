"""Column expressions: IPv4 addresses and networks, raw purchase line rules."""
