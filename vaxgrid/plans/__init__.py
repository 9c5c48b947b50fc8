"""Jobs composed from the sources, functions and operators: views, reports, repairs."""
