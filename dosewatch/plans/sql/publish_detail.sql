SELECT * FROM {{include:timeliness_detail}}
