"""Complete jobs and reports. Every public function named like a job takes
``(spark, root)``, where ``root`` is the folder holding the lake's tables."""
