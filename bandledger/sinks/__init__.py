"""Output writers. Each output goes to its own named subdirectory of the job's output directory."""
