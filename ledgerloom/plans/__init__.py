"""Business analyses as DataFrame -> DataFrame functions."""
