"""Writers: consolidated CSV and XLSX exports, ledger reports and document texts."""
