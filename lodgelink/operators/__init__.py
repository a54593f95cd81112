"""DataFrame-to-DataFrame operators of the linker."""
