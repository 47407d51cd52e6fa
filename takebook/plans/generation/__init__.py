"""Track requests through the generation service using its call and poll logs."""
