"""Star schema ETL and reporting for software bill of materials (SBOM) exports."""
