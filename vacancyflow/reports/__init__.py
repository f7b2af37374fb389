"""Reports on raw and cleaned vacancies, implemented as DataFrame transformations."""
