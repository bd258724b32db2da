"""Jobs: operators wired to table locations, one function per report."""
