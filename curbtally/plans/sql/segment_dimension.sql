SELECT * FROM readable_segments QUALIFY $least_of_its_id
