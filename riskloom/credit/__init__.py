"""Domain logic for loan applications: schema, features and applicant linkage."""
