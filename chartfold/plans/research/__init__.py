"""Research use of patient data: objection history and export eligibility."""
