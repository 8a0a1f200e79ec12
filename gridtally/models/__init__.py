"""Statistical models, trained and scored in Spark. Only fixed-size parameters reach the driver."""
