"""Messages on the two topics, and the Structured Streaming monitor and relay."""
