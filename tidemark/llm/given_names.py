"""Given names by script and gender, by which people are recognised in texts.

Names that are mostly other words at the start of a sentence (Will, May, April) are left out.
"""

from __future__ import annotations

KNOWN_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adele Adriana Agata Agnes Agnieszka Aisha Alejandra Alessandra Alessia Alexandra Alexis Alice Alicia Alina Alma Amalia Amanda Amber Amelia
        Amélie Amina Amparo Amy Ana Anastasia Andrea Angela Ángela Angelika Angelina Anita Anja Anke Ann Anna Annabel Anne Annette Annika Antje Antonia Ariana
        Ashley Astrid Audrey Aurélie Ava Barbara Beate Beatrice Beatriz Becky Begoña Belén Bella Bernadette Beth Betty Beverly Bianca Birgit Bonnie Brenda
        Bridget Brigitte Brittany Brooke Camila Camille Candice Carina Carla Carmen Carol Carolina Caroline Carolyn Catalina Caterina Catherine Cathy Cecilia
        Céline Charlotte Chantal Cheryl Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Clémence Clotilde
        Concepción Conchita Connie Constance Consuelo Cristina Cynthia Dagmar Daniela Danielle Dawn Deborah Delphine Denise Diana Diane Dolores Donna Dora Doris
        Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Élise Elisa Elisabeth Elizabeth Elke Ella Ellen Élodie Elsa Elvira Emily Emma Erica Erika
        Esperanza Estelle Esther Eugenia Eva Eve Evelyn Fatima Federica Felicia Fernanda Fiona Flora Florence Frances Francesca Francisca Franziska Françoise
        Frieda Gabriela Gabriele Gabrielle Gemma Geneviève Georgia Gerda Gertrud Gina Giovanna Gisela Giulia Glenda Gloria Greta Gretchen Guadalupe Gudrun
        Hannah Hanna Hannelore Harriet Heather Heidi Heike Helen Helena Hélène Helga Henrietta Hilda Hildegard Ida Ilse Imani Ines Inés Inge Ingeborg Ingrid
        Irene Irina Iris Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmin Jasmine Jean Jeanne Jennifer Jenny Jessica Jill Joan
        Joanna Johanna Josefa Josefina Joséphine Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Karolina Kate
        Katharina Katherine Kathleen Kathrin Kathryn Katja Katrin Katarzyna Kelly Kerstin Kimberly Kirsten Klara Kristen Kristin Kristina Lara Larissa Laura
        Lauren Laurence Lea Léa Leah Leila Lena Leonie Leslie Leticia Lidia Lilian Liliana Lily Linda Lisa Lola Lorena Louise Lourdes Lucia Lucía Lucie Lucy
        Luisa Lydia Lynn Madeleine Madison Magdalena Maite Malgorzata Małgorzata Manon Manuela Mar Marcela Margaret Margarita Margarete Margot Marguerite Maria
        María Mariana Marianne Maribel Marie Marilyn Marina Marion Marisa Marisol Marlene Marta Martha Martina Martine Mary Mathilde Maureen Megan Melanie
        Melissa Mercedes Mia Michaela Michelle Mila Mildred Miranda Miriam Molly Monica Mónica Monika Monique Montserrat Nadia Nadine Nancy Naomi Natalia
        Natalie Nathalie Nicole Nina Noelia Nora Norma Núria Nuria Odile Olga Olivia Pamela Paola Patricia Patrizia Paula Paulina Pauline Penelope Petra Phyllis
        Pilar Priya Rachel Ramona Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosario Rosemarie Rosemary Roxana Ruth Sabine Sabrina Sally
        Samantha Sandra Sara Sarah Saskia Selina Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange Soledad Sonia Sonja Sophia Sophie
        Stefanie Stella Stephanie Stéphanie Susan Susana Susanne Suzanne Svenja Sylvia Sylvie Tamara Tania Tanja Tatiana Teresa Thérèse Theresa Tiffany Tina
        Tracy Ulrike Ursula Ute Valentina Valeria Valérie Valerie Vanessa Vera Verena Verónica Veronica Veronika Véronique Victoria Viktoria Viola Virginia
        Virginie Vivian Waltraud Wanda Wendy Wilma Ximena Yasmin Yolanda Yvette Yvonne Zoe Zoé""".split(),
    ("latin", "m"): """
        Aaron Abdul Abel Abraham Achim Adam Adolfo Adrian Adrián Adrien Agustín Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre
        Alexei Alfonso Alfred Alfredo Ali Allan Allen Alois Álvaro Anders Andre André Andreas Andreu Andrés Andrew Andrzej Andy Angelo Ángel Anthony Antoine Anton
        Antonio António Armando Arnaud Arnold Arthur Arturo Arne Augustin Austin Axel Baptiste Bartholomew Bastian Ben Benedikt Benjamin Benoît Bernard
        Bernardo Bernd Bernhard Bert Bill Björn Bob Boris Brad Bradley Brandon Brendan Brian Bruce Bruno Bryan Burkhard Byron Calvin Cameron Carl Carlo Carlos
        Carsten Cédric Cesar César Charles Chris Christian Christoph Christophe Christopher Claude Claus Clemens Clément Clifford Colin Conrad Constantin Craig
        Cristian Curtis Cyril Damian Damien Dan Daniel Daniele Dario Darren David Davide Dean Dennis Derek Detlef Didier Diego Dieter Dietmar Dirk Dmitri
        Domingo Dominic Dominik Dominique Donald Douglas Duncan Dylan Edgar Eduard Eduardo Edward Edwin Elias Elijah Emil Emilio Emmanuel Enrico Enrique Eric
        Erich Erik Ernest Ernesto Ernst Esteban Ethan Étienne Eugen Eugene Fabian Fabien Fabio Federico Felipe Felix Félix Ferdinand Fernando Filip Florian
        Francesco Francis Francisco Franck François Frank Franz Fred Frederic Frédéric Frederick Friedrich Fritz Gabriel Gary Gaspar Geoffrey Georg George
        Georges Gérard Gerald Gerardo Gerhard Gert Gilbert Gilles Giorgio Giovanni Giuseppe Gonzalo Gordon Graham Greg Gregor Gregory Grzegorz Guido Guillaume
        Guillermo Günter Günther Gustav Gustavo Hans Harald Harold Harry Hartmut Hassan Hector Héctor Heiko Heinrich Heinz Helmut Hendrik Henri Henrik Henry
        Herbert Hermann Holger Horst Howard Hubert Hugh Hugo Ian Ibrahim Ignacio Igor Iker Ingo Isaac Isaiah Ismael Ivan Iván Jack Jacob Jacques Jaime Jakob
        James Jan Janusz Jared Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Johann Johannes
        John Johnny Jon Jonas Jonathan Jordan Jordi Jorge Jörg José Jose Josef Joseph Joshua Josué Juan Jules Julian Julián Julien Julio Jürgen Justin Kai Karl
        Karsten Keith Ken Kenneth Kevin Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Larry Laurent Lawrence Leandro Lee Leo Leon León Leonard Leonardo
        Leopold Lewis Liam Logan Lorenzo Lothar Louis Luc Luca Lucas Ludwig Luigi Luis Lukas Luke Lutz Maciej Malcolm Manfred Manuel Marc Marcel Marco Marcos
        Marcus Marek Mario Marius Mark Markus Martin Martín Marvin Mason Mateo Mathias Mathieu Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian
        Michael Michał Michel Miguel Mike Milan Mohamed Mohammed Moritz Muhammad Nathan Nathaniel Neil Nicholas Nick Nicolas Nicolás Niklas Nikolai Nils Noah
        Norbert Norman Olaf Oliver Olivier Omar Oscar Óscar Oskar Otto Owen Pablo Paolo Pascal Patrice Patrick Patrik Paul Paulo Pavel Pedro Per Peter Phil
        Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin Rafael Raimund Rainer Ralf Ralph Ramón Ramon Randy Raphael Raúl Raul Ray Raymond Reinhard
        Reiner Rémi René Rene Ricardo Richard Rick Robert Roberto Robin Rodrigo Roger Roland Rolf Roman Ronald Rory Ross Roy Rubén Rudolf Rüdiger Russell Ryan
        Salvador Sam Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Sergei Sergio Seth Shane Siegfried Simon Simón Stanley Stefan Stefano Stephan
        Stéphane Stephen Steve Steven Stuart Sven Sylvain Tadeusz Ted Teodoro Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Till Tim Timothy
        Tobias Todd Tom Tomás Tomasz Tommy Tony Torsten Travis Trevor Tristan Tyler Udo Ulrich Umberto Uwe Valentin Vicente Victor Víctor Viktor Vincent
        Vladimir Volker Walter Warren Wayne Werner Wilfried Wilhelm William Willy Wojciech Wolfgang Xavier Yann Yannick Yves Zachary""".split(),
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анжела Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена
        Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья
        Нина Оксана Олеся Ольга Полина Раиса Светлана Софья София Тамара Татьяна Ульяна Юлия Яна""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
        Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел
        Пётр Петр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Федор Юрий Ярослав""".split(),
}

# Words that make a place, a body or a thing of the given name before them (Victoria Station).
NOT_SURNAMES = frozenset(
    "Academy Airport Avenue Award Bay Beach Bridge Castle Cathedral Church City Club College County Cup Day Falls Foundation "
    "Garden Gardens Hall Hospital Hotel House Inc Institute Island Islands Lake Library Ltd Museum Museums Palace Park Prize River "
    "Road School Society Square Stadium Station Street Theatre Tower University Valley "
    "Australia Austria Belgium Brazil Canada China France Germany India Ireland Italy Japan Mexico Portugal Russia Spain Switzerland Texas".split()
)
