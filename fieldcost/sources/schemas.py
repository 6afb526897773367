"""Input table schemas and the mappings from column names to CSV export headers."""

VISIT_HEADERS = {
    "job_number": "Job Number",
    "quote_number": "Quote Number",
    "customer_order_number": "Customer Order Number",
    "job_type": "Job Type",
    "status": "Status",
    "job_category": "Job Category",
    "customer_name": "Customer Name",
    "site_name": "Site Name",
    "engineer": "Engineer",
    "job_travel": "Job Travel",
    "time_on_site": "Time on Site",
    "time_off_site": "Time off Site",
    "home_time": "Home Time",
    "material_cost": "Material Cost",
    "material_sell": "Material Sell",
    "total_sell": "Total Sell",
    "job_ref_1": "Job Ref 1",
    "job_ref_2": "Job Ref 2",
    "expense_cost": "Expense Cost",
    "expense_sell": "Expense Sell",
    "reference_number": "Reference Number",
    "quoted_number": "Quoted Number",
    "completed_date": "Completed Date",
    "total_cost_per_job": "Total Cost per Job",
}

PART_HEADERS = {
    "job_id": "JobID",
    "visit_start_date": "VisitStartDate",
    "visit_end_date": "VisitEndDate",
    "site": "Site",
    "part_number": "PartNumber",
    "part_description": "PartDescription",
    "engineer": "Engineer",
    "quantity": "Quantity",
    "unit_cost": "Cost",
    "unit_sell": "Sell",
}

ROSTER_FLAGS = (
    "is_assistant",
    "is_subcontractor",
    "is_ten_hour",
    "is_on_site_pay",
    "is_special_overhead",
    "is_zero_overhead",
    "is_management",
    "is_night",
)

# Ingestion metadata added to each export line: a unique ID, source file name and arrival time.
_LOAD_COLUMNS = {
    "row_id": "bigint",
    "batch_id": "string",
    "received_at": "timestamp_ntz",
}

TABLE_COLUMNS = {
    "visit_rows": {**_LOAD_COLUMNS, **dict.fromkeys(VISIT_HEADERS, "string")},
    "part_lines": {**_LOAD_COLUMNS, **dict.fromkeys(PART_HEADERS, "string")},
    "workers": {
        "worker": "string",
        "weekday_rate": "double",
        "weekend_rate": "double",
        "promoted_on": "date",
        **dict.fromkeys(ROSTER_FLAGS, "boolean"),
    },
    "rate_changes": {
        "change_id": "bigint",
        "worker": "string",
        "effective_on": "date",
        "weekday_rate": "double",
        "weekend_rate": "double",
    },
    "inbox_files": {
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
}
