"""Reading landed extracts, CSV transfer files and the versioned table store."""
