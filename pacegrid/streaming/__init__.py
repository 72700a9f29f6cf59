"""Jobs that publish or consume messages. ``sql/`` defines their final results in plain SQL."""
