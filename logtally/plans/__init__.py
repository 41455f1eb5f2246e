"""Jobs built from the operators: warehouse reports, file report jobs, run serving and batch upserts."""
