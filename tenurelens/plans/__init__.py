"""Jobs: compositions of the operators that read raw exports from a folder
and return, or store, finished datasets."""
