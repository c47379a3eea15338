"""Employee office presence derived from turnstile events."""
