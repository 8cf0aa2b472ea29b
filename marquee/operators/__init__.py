"""Generic, skew-tolerant DataFrame operators that do not depend on the catalogue schema."""
